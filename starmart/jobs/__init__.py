"""One callable per named query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of Parquet tables (``order_rows``, ``feed_files``,
``feed_lines`` and the ``wh_`` warehouse snapshot). Jobs that store tables write
under the session's output root (see ``starmart.session``).
"""
