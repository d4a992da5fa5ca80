"""Column-level helpers. Expressions are built from Spark built-ins and work with ANSI mode on or off."""
