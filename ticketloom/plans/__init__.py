"""Predefined queries, each a function of `(spark, folder)` over the helpdesk data in that folder.

They bind the library's transformations and jobs to the dates in `inputs`. A query whose job writes
tables puts them in a new scratch folder and returns rows read back from them. Where a query can be
expressed in plain SQL, `sql/` holds the equivalent statement, and the tests compare the two.
"""
