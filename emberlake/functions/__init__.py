"""Column expressions for parsing and cleaning the feed's raw strings. All run in the JVM and are independent
of the session time zone and ANSI mode."""
