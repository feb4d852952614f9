"""A people-analytics warehouse on Apache Spark.

Transforms raw exports from the HR, recruiting, review, engagement and pay-band systems into a monthly
roster, reporting marts, data quality checks and analyses. ``rosterlake.plans.build`` is the
main job, and each package's ``queries`` module exposes its results as ``(spark, data_dir)``
functions.
"""
