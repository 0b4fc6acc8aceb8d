"""Column expressions: label text cleaning, time parts and measure parsing. All run JVM-side."""
