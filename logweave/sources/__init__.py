"""Readers: tables, log files, sockets and message topics."""
