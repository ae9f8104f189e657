"""screentick: a Spark warehouse relating film releases to stock-market sectors.

The package turns raw per-ticker price lines, an exchange listing, a
ticker-to-sector mapping and a film catalogue into a star schema (film,
company and calendar dimensions; daily sector and film-by-sector facts),
and answers ranking, release-day and data-quality reports over it.

Every public function either maps DataFrames to DataFrames or is a job
``(spark, data_dir) -> DataFrame`` that reads the raw tables from
``data_dir`` and returns its result; jobs that store tables write them under
the session's shared checkpoint folder.
"""

__version__ = "0.1.0"
