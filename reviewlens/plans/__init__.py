"""Whole jobs. Functions named after a job take ``(spark, source_dir)``: the folder holding
the site's tables as ``<table>.parquet``. Jobs that write put their output in a fresh folder
under the session's output root (``reviewlens.config``)."""
