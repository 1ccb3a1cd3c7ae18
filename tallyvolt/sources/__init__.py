"""Readers for invoice data in databases, landing folders and staging folders."""
