"""Readers and writers: detail tables, landed CSV extracts, CSV exchange files."""
