"""forumlens: behaviour analytics for question-and-answer forum exports on Spark.

Raw questions and answers are typed by :mod:`forumlens.operators.cleaning`;
the analyses in :mod:`forumlens.operators` take and return DataFrames;
:mod:`forumlens.plans` runs them over a folder of raw tables;
:mod:`forumlens.streaming` keeps them current as files arrive.
"""

__version__ = "0.1.0"
