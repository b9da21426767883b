"""Jobs: read feeds, run the transforms of ``shopflow.operators`` and store tables.

Every job takes a Spark session and the folder holding the raw feeds; table
jobs also take the run time (``as_of``) and the catalog namespace they write to.
"""
