"""DataFrame -> DataFrame operators: reports, checks, graph and model jobs.

Every operator is lazy and distributed; none collects rows to the Spark driver.
"""
