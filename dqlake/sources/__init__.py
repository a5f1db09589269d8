"""Readers and writers: Parquet tables, CSV trees and logs, schema files, JDBC."""
