"""Column functions: text keys, object uris and vector arithmetic, all JVM-side where possible."""
