"""Document rendering: HTML as column expressions, PDF pages laid out in Spark."""
