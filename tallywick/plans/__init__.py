"""Whole jobs over stored tables.

Every job takes the Spark session and the folder that holds the tables
(``<name>.parquet`` each) and returns a DataFrame; nothing is collected.
"""
