"""Reusable column expressions. Each defines one business rule in a single place and runs in the JVM."""
