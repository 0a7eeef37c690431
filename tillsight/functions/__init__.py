"""Column expressions: exact parsing of raw text, text normalisation, exact
half-up money arithmetic and seeded key-hash draws. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
