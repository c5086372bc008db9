"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame; optional keyword arguments carry the job's parameters.

Modules: ``films`` (ratings, popularity, similarity), ``models`` (factorisation,
regression, classifiers, clustering, PCA), ``stats``, ``catalog`` (ingestion and the film
catalog), ``exports`` (file round trips), ``weather``, ``people``, ``shop``, ``books``,
``graph``, ``logs`` and ``custom`` (a user's own row function).
"""
