"""Durable storage for intermediate and final results, tolerant of executor loss and interrupted jobs."""
