"""Readers and writers. Every reader declares an explicit schema to avoid scanning files for schema inference."""
