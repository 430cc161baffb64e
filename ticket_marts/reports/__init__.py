"""Reports on the marts and load history, implemented as DataFrame transformations.

A `tickets` argument is the ticket fact table, or any DataFrame with the fact columns that the
function reads. Dimensions are joined after aggregation where possible, and always with tickets on
the left, so that tickets with unknown agents or departments are still counted.
"""
