"""Customer, sales and basket analytics for retail invoice lines, on Apache Spark.

``functions``  column expressions shared by the operators
``operators``  transformations from DataFrame to DataFrame
``sources``    readers and writers: workbooks, warehouse tables and CSV reports
``plans``      batch jobs that build and update the warehouse
``streaming``  Structured Streaming jobs that incrementally update tables from a feed
``queries``    predefined queries over a directory of source tables
"""
