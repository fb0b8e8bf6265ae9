"""Column expressions shared by the jobs; all run JVM-side inside whole-stage codegen."""
