"""Column expressions composed of Spark built-in functions. They work with ANSI mode on or off."""
