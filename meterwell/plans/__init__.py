"""Analysis pipelines composed from sources, operators and models.

This package contains three kinds of function:

* transformations take and return DataFrames;
* reports take ``(spark, data_dir)``, read the Parquet input tables and return a DataFrame;
* jobs, named ``run_...``, read raw files, write their results and return a ``JobResult``.
"""
