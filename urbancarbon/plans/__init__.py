"""Jobs over a folder of tables, one function of (spark, folder) per job."""
