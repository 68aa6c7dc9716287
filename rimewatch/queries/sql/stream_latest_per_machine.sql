-- uses: latest_per_machine
SELECT * FROM latest_per_machine
