"""Readers and writers: declared input schemas, payload decoding, file scans and table sinks."""
