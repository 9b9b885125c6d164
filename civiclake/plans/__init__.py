"""DataFrame transformations for the Bronze, Silver and Gold layers and the dashboard panels."""
