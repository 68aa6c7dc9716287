"""Readers and writers for input tables, stored tables, plain files and Kafka."""
