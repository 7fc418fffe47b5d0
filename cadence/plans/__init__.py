"""Complete jobs. Each public function takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns its result as a DataFrame.

Jobs that compare against a clock take ``as_of`` (naive local time); its
default is :data:`cadence.plans.common.DEFAULT_AS_OF`, the reporting clock of
the example catalog. Constants ending in ``_SQL`` restate a job's result in
plain SQL over the same tables, for cross-checking with another engine.
"""
