"""``DataFrame -> DataFrame`` building blocks: cleaning, revenue, customers, quality,
incremental merges, numbering, sketches and models."""
