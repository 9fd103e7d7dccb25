"""Sizing for loads and key ranges: split keys, hot keys, data volumes and a Bloom filter of stored keys."""
