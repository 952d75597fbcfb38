"""Column expressions. All of them are native Spark expressions and behave the same with ANSI mode on or off."""
