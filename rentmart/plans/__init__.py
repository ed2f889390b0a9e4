"""Pipelines that build, update, restart and publish the warehouse."""
