-- uses: unique_panel
SELECT * EXCLUDE (n_copies) FROM unique_panel
