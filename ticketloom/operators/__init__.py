"""DataFrame transformations: weekly report steps, and skew-tolerant joins and scans."""
