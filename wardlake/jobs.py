"""Registry of the library's jobs, keyed by function name."""

from wardlake.plans import full_load
from wardlake.plans.database import transfer
from wardlake.plans.documents import building, exchange, histories, migration, upkeep
from wardlake.plans.ingest import appending, merging, sheets, workbooks
from wardlake.plans.latency import benchmark, statistics
from wardlake.plans.models import forecast, next_room, returns, segments
from wardlake.plans.quality import (
    constraints,
    reconciliation,
    strict_schema,
    synchronization,
)
from wardlake.plans.reports import documents, publishing, relational
from wardlake.plans.usage import attendance, estimates, flow, room_states, visits
from wardlake.streaming import boards, ingest, patients

JOBS = {
    job.__name__: job
    for job in (
        full_load.load_workbooks,
        full_load.workbooks_to_reports,
        appending.append_delivery,
        appending.load_activity_log,
        appending.load_room_log,
        merging.upsert_patients,
        merging.merge_new_activities,
        sheets.union_logs,
        sheets.parse_timestamps,
        sheets.coerce_types,
        workbooks.scan_excel,
        workbooks.check_workbooks,
        relational.patients_by_age_band,
        relational.patients_per_room,
        relational.patients_by_gender,
        relational.patients_by_gender_collated,
        relational.most_common_ages,
        relational.least_common_ages,
        relational.most_used_rooms,
        relational.most_used_rooms_all,
        relational.least_used_rooms,
        relational.least_used_rooms_all,
        relational.busiest_day,
        documents.patients_by_age_band_docs,
        documents.patients_per_room_docs,
        documents.patients_by_gender_docs,
        documents.most_common_ages_docs,
        documents.least_common_ages_docs,
        documents.most_used_rooms_docs,
        documents.least_used_rooms_docs,
        documents.busiest_day_docs,
        publishing.publish_reports,
        publishing.publish_reports_docs,
        constraints.check_primary_key,
        constraints.check_foreign_keys,
        constraints.check_not_null,
        constraints.check_lengths,
        constraints.audit_stored_keys,
        strict_schema.migrate_to_strict_schema,
        reconciliation.reconcile_stores,
        reconciliation.reconcile_reports,
        synchronization.sync_stores,
        building.load_patient_docs,
        building.load_room_docs,
        migration.nest_patients,
        migration.nest_rooms,
        migration.nest_rooms_by_month,
        migration.unwind_patient_docs,
        upkeep.merge_patient_docs,
        upkeep.refresh_embedded_room_names,
        histories.lookup_patient_histories,
        histories.patient_history_summary_docs,
        exchange.scan_documents,
        exchange.scan_room_documents,
        exchange.import_collections,
        statistics.latency_summary,
        statistics.latency_pivot,
        statistics.backend_comparison,
        statistics.approx_latency_percentiles,
        attendance.daily_patient_counts,
        attendance.attended_vs_registered,
        attendance.room_demographics,
        attendance.monthly_top_rooms,
        attendance.daily_peak_occupancy,
        visits.patient_visits,
        flow.room_transitions,
        flow.room_stay_times,
        flow.room_flow_rank,
        flow.patient_contact_groups,
        room_states.room_status_durations,
        room_states.activity_room_status,
        estimates.approx_patients_per_room,
        estimates.approx_rolling_patients,
        forecast.forecast_room_patients,
        next_room.predict_next_room,
        returns.predict_patient_return,
        segments.patient_segments,
        ingest.stream_workbook_activities,
        ingest.stream_load_activities,
        boards.stream_patients_per_room,
        boards.stream_daily_patients,
        boards.stream_room_current_status,
        patients.stream_patient_docs,
        patients.stream_patient_visits,
        transfer.database_round_trip,
        transfer.extract_database,
        transfer.load_strict_database,
        benchmark.benchmark_layouts,
    )
}
