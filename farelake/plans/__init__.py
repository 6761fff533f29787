"""Scheduled jobs that load and refresh monthly data and update the marts."""
