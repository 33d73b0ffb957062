"""Jobs for managing sessions, proxies, user agents and cookies."""
