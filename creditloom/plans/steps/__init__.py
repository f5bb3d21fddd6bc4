"""Individual feature build steps, each applied to one table, for tracing how a value is derived."""
