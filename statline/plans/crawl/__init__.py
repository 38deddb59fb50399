"""Extract posts and accounts from the social site's landed pages, and plan the next fetches.

This package does not fetch pages itself.
"""
