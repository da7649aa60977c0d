"""Read the vocabulary files of byte-level BPE tokenizers."""

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules. The vocabulary's size does not depend on any corpus.

    Attributes:
        ids: Mapping from token bytes to token id. Every single byte is a token.
        merges: One (left id, right id, priority, merged id) row per rule. The rule with the lowest
            priority value is applied first.
        prefers_whole: Whether to skip merging for a pre-token that is already a token.
        special_strings: Strings that the file declares to be a single token wherever they occur.
    """

    ids: dict[bytes, int]
    merges: np.ndarray
    prefers_whole: bool
    special_strings: tuple[str, ...] = ()


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a `.tiktoken` rank file or a `tokenizers` JSON file from the local file system."""
    path = Path(path)
    return _read_json(path) if path.suffix == ".json" else _read_tiktoken(path)


def _read_tiktoken(path: Path) -> Vocabulary:
    """Read a rank file. Two tokens merge if their concatenation has a rank, used as the priority."""
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ids[token[:split_at]], ids[token[split_at:]], rank, rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    ]
    return Vocabulary(
        ids, np.array(merges, np.int32).reshape(-1, 4), prefers_whole=True
    )


def _read_json(path: Path) -> Vocabulary:
    tokenizer = json.loads(path.read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pretokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported_options = [
        tokenizer.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    token_to_id = model["vocab"]
    char_to_byte = _unicode_to_bytes()
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], priority, token_to_id[left + right])
        for priority, (left, right) in enumerate(pairs)
    ]
    return Vocabulary(
        ids={
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in token_to_id.items()
        },
        merges=np.array(merges, np.int32).reshape(-1, 4),
        prefers_whole=bool(model.get("ignore_merges")),
        special_strings=tuple(token["content"] for token in added_tokens),
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map the characters used in JSON vocabularies back to bytes.

    Visible Latin-1 bytes are encoded as themselves, and the rest as code points from U+0100 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
