"""Spark jobs that analyze the web browsing of a known professional audience.

Page views are matched to a site taxonomy, summarized into sessions, visit
frequencies and behavioral personas, and benchmarked by each pharma site's
authenticated share and audience reach against its peers.
"""
