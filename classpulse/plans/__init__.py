"""Ready-made jobs over a folder of raw tables.

Each public function takes ``(spark, tables_dir)`` (and optional run
settings), reads the raw tables it needs, and returns the report as a lazy
DataFrame. Jobs that publish several tables also write them under the
warehouse folder (see :func:`classpulse.plans.common.warehouse_root`).
"""
