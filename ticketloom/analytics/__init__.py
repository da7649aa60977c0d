"""Analyses beyond the weekly report, implemented as DataFrame transformations.

By convention, a `tickets` argument has one row per ticket, from `current_tickets`, `ticket_facts`
or a snapshot; `measured` is the output of `ticket_measures`; and `..._log` is a change log.
"""
