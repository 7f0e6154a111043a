"""Job definitions that read inputs, apply operators and models, and write outputs.

Every job is a function that takes a Spark session and a `shelfcast.sources.readers.Source`, and returns
its main result as a DataFrame. Jobs that also write files or reports take an ``output_dir``.
"""
