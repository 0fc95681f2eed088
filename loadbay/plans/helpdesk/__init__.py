"""Helpdesk plans for tickets, users, organizations and their lookup tables."""
