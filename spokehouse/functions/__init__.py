"""Column helpers. They take column names or SQL expressions and return built-in expressions, never UDFs."""
