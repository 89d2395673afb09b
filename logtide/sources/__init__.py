"""Readers with declared schemas: stored tables, Kafka topics, text files and line streams."""
