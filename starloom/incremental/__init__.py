"""Incremental loads that apply the feed to stored tables without a full rebuild.

Each job initializes its tables from the report on its first run, then applies only unprocessed
batches. The record of processed batches is committed together with their rows.
"""
