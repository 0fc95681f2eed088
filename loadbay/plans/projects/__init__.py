"""Customer projects: nested records with bridges, tags, territories, stage changes and results."""
