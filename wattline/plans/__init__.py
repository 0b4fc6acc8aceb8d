"""End-to-end jobs. Each public job takes ``(spark, root)``, reads the input tables under
``root`` and returns the resulting DataFrame; jobs that publish tables write them first."""
