"""End-to-end jobs taking ``(spark, root)``, where ``root`` holds the input tables, with result SQL beside each job."""
