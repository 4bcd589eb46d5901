"""Training-data operators: text, web-page and vector jobs over document tables."""
