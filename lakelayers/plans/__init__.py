"""Product definitions and the Spark jobs built from them."""
