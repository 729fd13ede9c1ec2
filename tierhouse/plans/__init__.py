"""DataFrame transformations that define the data warehouse of a business-listing service.

The data covers businesses (`buid`) and their package orders, websites, work jobs and decommissioning.
"""
