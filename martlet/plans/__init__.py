"""The marts and reports (``vehicle``, ``commerce``, ``stub``), their stored runs
(``incremental``) and one runnable job per query (``jobs``)."""
