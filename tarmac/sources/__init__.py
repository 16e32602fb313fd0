"""Reading feed tables and CSV text; writing warehouse tables and exports."""
