"""Tables for the dashboard's four tabs. Rendering is left to the front end."""
