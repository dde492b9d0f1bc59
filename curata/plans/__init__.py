"""Composed jobs: curation runs, the master table, dashboard questions, landing drops,
uploads and data-quality reports.  Jobs named after a question take ``(spark, root)``,
read the raw tables under ``root`` and return a DataFrame."""
