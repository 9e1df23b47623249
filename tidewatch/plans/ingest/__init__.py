"""Data ingestion: load text files into typed tables, publish files to a topic, and archive the topic."""
