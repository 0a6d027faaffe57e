"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Documents have an integer `doc_id` and a
`text` column; pages have an integer `page_id`, a `url` and an `html` column. Operators process all
rows without truncating text, and store intermediate tables under `spark.checkpoint.dir` so that
they survive executor loss.
"""
