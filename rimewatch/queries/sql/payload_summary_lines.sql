-- uses: journal_payloads
SELECT
    id,
    if(len(json_keys(payload)) > 0, concat_ws(' | ',
        'batch_id: ' || coalesce(nullif(payload ->> 'batch_id', ''), payload ->> 'lot_id', 'n/a'),
        'machine_type: ' || coalesce(machine_type, 'n/a'),
        'supplier: ' || coalesce(nullif(supplier, ''), noted_supplier, 'n/a'),
        'state: ' || coalesce(state, 'n/a'),
        'alarm_code: ' || coalesce(alarm_code, 'n/a'),
        'zone: ' || coalesce(payload ->> 'zone', 'n/a'),
        'room_id: ' || coalesce(room_id, 'n/a'),
        'temperature_c: ' || coalesce((payload ->> 'temperature_c') || '°C', 'n/a'),
        'humidity_pct: ' || coalesce((payload ->> 'humidity_pct') || '% HR', 'n/a'),
        'pressure_bar: ' || coalesce((payload ->> 'pressure_bar') || ' bar', 'n/a'),
        'vibration_mm_s: ' || coalesce((payload ->> 'vibration_mm_s') || ' mm/s', 'n/a'),
        'motor_current_a: ' || coalesce((payload ->> 'motor_current_a') || ' A', 'n/a'),
        'rpm: ' || coalesce((payload ->> 'rpm') || ' rpm', 'n/a'),
        'cycle_count: ' || coalesce((payload ->> 'cycle_count') || ' cycles', 'n/a')
    ), 'payload non JSON') AS summary
FROM journal_payloads
