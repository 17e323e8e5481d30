"""Named jobs: each takes a SparkSession and the folder holding the tables.

Every function returns a lazy DataFrame (jobs that must write first, such as
the streams, write and then return what they wrote).
"""
