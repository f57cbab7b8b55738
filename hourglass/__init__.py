"""hourglass: irregular clinical event timelines to model-ready sequence datasets on Spark.

Every public operator is a DataFrame -> DataFrame (or Column -> Column) function, usable with
``df.transform``; anything learned from data (scalers, item means, vocabularies, dictionaries,
split points) is a small DataFrame that a ``fit`` step returns and an ``apply`` step joins back.
Job functions in :mod:`hourglass.plans` take ``(spark, data_dir)`` and return a lazy DataFrame.
"""

__version__ = "0.1.0"
