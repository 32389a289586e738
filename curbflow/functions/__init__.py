"""Column expressions. Everything here runs JVM-side inside whole-stage codegen."""
