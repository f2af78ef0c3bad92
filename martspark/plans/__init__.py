"""The marketplace models: staging, star schema, BI, profiling and checks."""
